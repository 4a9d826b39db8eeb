SELECT bank, count(*) AS review_count FROM analysed_reviews WHERE bank IS NOT NULL
GROUP BY bank ORDER BY review_count DESC, bank
