SELECT *
FROM corrected_finals
