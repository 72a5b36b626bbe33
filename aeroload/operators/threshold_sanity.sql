-- Threshold rows with a missing bound, non-increasing bounds or no allergen.
SELECT allergen_id, 'missing_bound' AS problem FROM pollen_limits
WHERE moderate_threshold IS NULL OR high_threshold IS NULL OR very_high_threshold IS NULL
UNION ALL
SELECT allergen_id, 'not_increasing' FROM pollen_limits
WHERE NOT (COALESCE(moderate_threshold, 11) < COALESCE(high_threshold, 70)
           AND COALESCE(high_threshold, 70) < COALESCE(very_high_threshold, 250))
UNION ALL
SELECT allergen_id, 'no_allergen' FROM pollen_limits l
WHERE NOT EXISTS (SELECT 1 FROM pollen_taxa t WHERE t.id = l.allergen_id)
