SELECT gender, count(id) AS apps, count(id) * if(gender = 'Male', 2500, 4000) AS out_of_pocket
FROM unnest(['Male', 'Female', 'Other']) genders(gender)
LEFT JOIN arms_applications
       ON gender = CASE applicant_gender_id WHEN 1 THEN 'Male' WHEN 2 THEN 'Female' ELSE 'Other' END
GROUP BY gender
