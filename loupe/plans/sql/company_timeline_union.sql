-- Funding rounds and both sides of acquisitions as one event list.
SELECT 'round' AS kind, round_id AS source_id, company_id, funded_at AS event_at, raised_amount AS amount
FROM funding_rounds
UNION ALL
SELECT 'acquired', acquisition_id, acquired_company_id, acquired_at, price_amount FROM acquisitions
UNION ALL
SELECT 'acquirer', acquisition_id, acquiring_company_id, acquired_at, price_amount FROM acquisitions
