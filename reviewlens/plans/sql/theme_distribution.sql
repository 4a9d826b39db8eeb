SELECT identified_theme, count(*) AS review_count FROM analysed_reviews
WHERE identified_theme IS NOT NULL GROUP BY identified_theme ORDER BY review_count DESC, identified_theme
