SELECT * FROM office_tallies
WHERE system_name = 'vehicle' AND ym LIKE '2025%' AND gender = 'Female' AND payment = 'Paid'
