SELECT b.bank_name, count(r.review_id) AS review_count
FROM banks b LEFT JOIN reviews r ON b.bank_id = r.bank_id
GROUP BY b.bank_id, b.bank_name ORDER BY review_count DESC
