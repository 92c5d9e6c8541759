WITH l AS (
  SELECT * FROM order_reviews
  WHERE order_id IS NOT NULL AND review_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id, review_id
    ORDER BY coalesce(updated_at, (TIMESTAMP '2025-01-01 00:00:00' + to_seconds(batch_id * 10))) DESC, batch_id DESC, review_score DESC NULLS LAST, review_comment_title DESC NULLS LAST, review_comment_message DESC NULLS LAST, review_creation_date DESC NULLS LAST, review_answer_timestamp DESC NULLS LAST) = 1
)
SELECT review_id, order_id, review_score, review_comment_title, review_comment_message, review_creation_date, review_answer_timestamp, updated_at, batch_id FROM l
