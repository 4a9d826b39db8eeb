SELECT review_id, bank_id FROM reviews
WHERE bank_id IS NOT NULL AND bank_id NOT IN (SELECT bank_id FROM banks WHERE bank_id IS NOT NULL)
