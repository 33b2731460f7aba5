WITH model_tables(table_name, table_synonyms, table_description) AS (
    VALUES ('accounts', 'customers, customer accounts', 'One row per customer company.'),
        ('sales_team', NULL, 'One row per covered account.'),
        ('opportunities', 'deals, opps', 'One row per deal, whether won, lost or in progress.'),
        ('products', NULL, 'One row per entry of the catalogue.')
), categories(table_name, dimension, dimension_description) AS (
    VALUES ('accounts', 'industry', 'The customer''s line of business.'),
        ('accounts', 'region', 'The sales region.'),
        ('sales_team', 'territory', 'The territory whose team covers the account.'),
        ('sales_team', 'timezone', 'The team''s time zone.'),
        ('opportunities', 'deal_type', 'The kind of deal.'),
        ('opportunities', 'stage', 'How far the deal has come.'),
        ('opportunities', 'competitor', 'The rival in the deal.'),
        ('opportunities', 'loss_reason', 'Why the deal was lost.'),
        ('products', 'brand', 'The name it is sold under.'),
        ('products', 'family', 'The group of related products.'),
        ('products', 'line_type', 'How it is delivered and billed.')
), sales_team AS (
    SELECT territory, CASE region WHEN 'West' THEN 'Pacific' WHEN 'Mountain' THEN 'Mountain'
        WHEN 'Central' THEN 'Central' WHEN 'East' THEN 'Eastern' END AS timezone
    FROM accounts WHERE territory IS NOT NULL
), occurrences AS (
    SELECT dimension, value
    FROM accounts UNPIVOT INCLUDE NULLS (value FOR dimension IN (industry, region))
    UNION ALL
    SELECT dimension, value
    FROM sales_team UNPIVOT INCLUDE NULLS (value FOR dimension IN (territory, timezone))
    UNION ALL
    SELECT dimension, value
    FROM opportunities
    UNPIVOT INCLUDE NULLS (value FOR dimension IN (deal_type, stage, competitor, loss_reason))
    UNION ALL
    SELECT dimension, value
    FROM products UNPIVOT INCLUDE NULLS (value FOR dimension IN (brand, family, line_type))
)
SELECT table_name, dimension, value, count(*) AS row_count,
    table_synonyms, table_description, dimension_description
FROM occurrences JOIN categories USING (dimension) JOIN model_tables USING (table_name)
GROUP BY ALL
