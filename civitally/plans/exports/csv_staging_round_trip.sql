SELECT * FROM hunting_applications
