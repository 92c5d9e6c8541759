SELECT review_id, order_id, review_score, review_comment_title, review_comment_message, date_trunc('second', review_creation_date) AS review_creation_date, date_trunc('second', review_answer_timestamp) AS review_answer_timestamp, coalesce(date_trunc('second', updated_at), (TIMESTAMP '2025-01-01 00:00:00' + to_seconds(batch_id * 10))) AS updated_at, batch_id
FROM order_reviews
WHERE review_id IS NOT NULL AND order_id IS NOT NULL AND batch_id IS NOT NULL
