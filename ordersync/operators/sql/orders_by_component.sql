-- Outstanding component quantities of released work orders, per component and sales order.
WITH waiting AS (
    SELECT upper(rtrim(i.code)) AS component_code, l.document_id,
           upper(rtrim(regexp_replace(h.number, '_[^_]*$', ''))) AS order_number,
           l.qty - coalesce(l.action_qty, 0) AS outstanding
    FROM doc_lines l JOIN doc_headers h ON h.id = l.document_id JOIN master_items i ON i.id = l.item_id
    WHERE l.type = 'INPUT' AND h.type = 'WORKORDER' AND h.status = 'RELEASED' AND contains(h.number, '_')),
orders AS (
    SELECT DISTINCT ON (upper(rtrim(number))) upper(rtrim(number)) AS order_number, partner_code, due_date
    FROM doc_headers WHERE type = 'ORDER' ORDER BY upper(rtrim(number)), id)
SELECT component_code, order_number, any_value(partner_code) AS partner_code, any_value(due_date) AS due_date,
       count(DISTINCT document_id) AS work_orders, CAST(sum(outstanding) AS DECIMAL(38,5)) AS outstanding_qty
FROM waiting LEFT JOIN orders USING (order_number)
WHERE outstanding > 0
GROUP BY component_code, order_number
