-- DuckDB: per dataset and load day the rows that came, were stored, and still waited, over the raw sheets and their load logs.
-- A row without a load day comes on 9999-12-31.
WITH
customers AS (SELECT r.*, coalesce(CAST(loaded_at AS DATE), DATE '9999-12-31') AS day FROM raw_customers r LEFT JOIN loads_customers USING (sheet_row)),
products AS (SELECT r.*, coalesce(CAST(loaded_at AS DATE), DATE '9999-12-31') AS day FROM raw_products r LEFT JOIN loads_products USING (sheet_row)),
orders AS (SELECT r.*, coalesce(CAST(loaded_at AS DATE), DATE '9999-12-31') AS day FROM raw_orders r LEFT JOIN loads_orders USING (sheet_row)),
order_items AS (SELECT r.*, coalesce(CAST(loaded_at AS DATE), DATE '9999-12-31') AS day FROM raw_order_items r LEFT JOIN loads_order_items USING (sheet_row)),
marketing AS (SELECT r.*, coalesce(CAST(loaded_at AS DATE), DATE '9999-12-31') AS day FROM raw_marketing r LEFT JOIN loads_marketing USING (sheet_row)),
feedback AS (SELECT r.*, coalesce(CAST(loaded_at AS DATE), DATE '9999-12-31') AS day FROM raw_feedback r LEFT JOIN loads_feedback USING (sheet_row)),
first_customers AS (SELECT customer_id, min(day) AS day FROM customers WHERE customer_id IS NOT NULL GROUP BY 1),
first_products AS (SELECT product_id, min(day) AS day FROM products WHERE product_id IS NOT NULL GROUP BY 1),
first_orders AS (SELECT order_id, min(day) AS day FROM orders WHERE order_id IS NOT NULL GROUP BY 1),
first_marketing AS (SELECT campaign_id, min(day) AS day FROM marketing WHERE campaign_id IS NOT NULL GROUP BY 1),
first_lines AS (SELECT order_id, product_id, min(day) AS day FROM order_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL GROUP BY 1, 2),
first_feedback AS (
  SELECT feedback_id, arg_min(struct_pack(o := order_id, c := customer_id), struct_pack(d := day, r := sheet_row)) AS parents, min(day) AS day
  FROM feedback WHERE feedback_id IS NOT NULL GROUP BY 1),
kept AS (
  SELECT 'customers' AS dataset, day AS came, day AS stored FROM first_customers
  UNION ALL SELECT 'products', day, day FROM first_products
  UNION ALL SELECT 'orders', day, day FROM first_orders
  UNION ALL SELECT 'marketing', day, day FROM first_marketing
  UNION ALL SELECT 'order_items', l.day, CASE WHEN o.day IS NOT NULL AND p.day IS NOT NULL THEN greatest(l.day, o.day, p.day) END
    FROM first_lines l LEFT JOIN first_orders o USING (order_id) LEFT JOIN first_products p USING (product_id)
  UNION ALL SELECT 'feedback', f.day, CASE WHEN o.day IS NOT NULL AND c.day IS NOT NULL THEN greatest(f.day, o.day, c.day) END
    FROM first_feedback f LEFT JOIN first_orders o ON o.order_id = f.parents.o LEFT JOIN first_customers c ON c.customer_id = f.parents.c),
arrived AS (
  SELECT 'customers' AS dataset, day FROM customers UNION ALL SELECT 'products', day FROM products UNION ALL SELECT 'orders', day FROM orders
  UNION ALL SELECT 'order_items', day FROM order_items UNION ALL SELECT 'marketing', day FROM marketing UNION ALL SELECT 'feedback', day FROM feedback),
grid AS (SELECT dataset, day FROM (SELECT DISTINCT dataset FROM arrived), (SELECT DISTINCT day FROM arrived))
SELECT dataset, nullif(day, DATE '9999-12-31') AS load_day,
  (SELECT count(*) FROM arrived a WHERE a.dataset = g.dataset AND a.day = g.day) AS arrived,
  (SELECT count(*) FROM kept k WHERE k.dataset = g.dataset AND k.stored = g.day) AS stored,
  (SELECT count(*) FROM kept k WHERE k.dataset = g.dataset AND k.came <= g.day AND (k.stored IS NULL OR k.stored > g.day)) AS waiting
FROM grid g
