SELECT opportunity_id, sku, deal_type, family,
    ('0x' || left(md5(opportunity_id::VARCHAR || sku), 8))::BIGINT % 100 AS bucket
FROM opportunities JOIN products ON status = 'Active'
WHERE (deal_type = 'New Business' AND is_won AND family = 'Appliance' AND bucket < 15)
    OR (deal_type = 'Expansion' AND family IN ('Cloud', 'Proxy', 'AI') AND bucket < 20)
    OR (deal_type = 'Renewal' AND bucket < 8)
