-- Revenue per product category for one year: quantity times the catalogue price, summed
-- exactly.  Copies of a sale (same sale_id) count once; sales without a catalogue match drop
-- out; a category whose sales all lack a price gets 0.  Runs over tables or views named
-- purchases and products, in a session whose time zone is UTC, with the year held in the
-- session variable report_year:
--   DECLARE OR REPLACE VARIABLE report_year INT DEFAULT 2024;
WITH s AS (
  SELECT DISTINCT sale_id, product_id, quantity
  FROM purchases
  WHERE sold_at >= make_timestamp(report_year, 1, 1, 0, 0, 0)
    AND sold_at < make_timestamp(report_year + 1, 1, 1, 0, 0, 0)
)
SELECT p.category, CAST(COALESCE(SUM(s.quantity * p.price), 0) AS DECIMAL(38,2)) AS revenue
FROM s JOIN products p ON p.product_id = s.product_id
GROUP BY p.category
