SELECT a.review_id, a.bank, b.bank_id, b.bank_id IS NOT NULL AS loaded
FROM analysed_reviews a LEFT JOIN banks b ON b.bank_name = a.bank
