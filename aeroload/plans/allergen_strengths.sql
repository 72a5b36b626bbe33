-- Every loaded allergen with its strength label.
WITH /*warehouse*/
x AS (SELECT 1)
SELECT name AS "Allergen",
       CASE WHEN allergenicity = 1 THEN 'Mild' WHEN allergenicity = 2 THEN 'Moderate' ELSE 'High' END AS "Allergen Strength"
FROM allergens
