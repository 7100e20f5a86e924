-- Row counts of the four rule tables.
SELECT 'exchange_mapping' AS table_name, count(*) AS row_count FROM exchange_mapping
UNION ALL SELECT 'scoring_rules', count(*) FROM scoring_rules
UNION ALL SELECT 'scoring_models', count(*) FROM scoring_models
UNION ALL SELECT 'qualitative_moat', count(*) FROM qualitative_moat
