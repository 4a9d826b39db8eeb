SELECT bank, identified_theme, count(*) AS review_count FROM analysed_reviews
WHERE bank IS NOT NULL AND identified_theme IS NOT NULL GROUP BY bank, identified_theme
ORDER BY bank, review_count DESC, identified_theme
