-- Active customers per first-order-month cohort and months since.
WITH m AS (SELECT DISTINCT cliente_ID, date_trunc('month', order_date) AS month
           FROM star WHERE cliente_ID IS NOT NULL AND order_date IS NOT NULL),
     c AS (SELECT cliente_ID, min(month) AS cohort FROM m GROUP BY cliente_ID),
     s AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY cohort)
SELECT CAST(c.cohort AS DATE) AS cohort,
       CAST(date_diff('month', c.cohort, m.month) AS BIGINT) AS months_since,
       count(*) AS active, s.cohort_size, count(*) / s.cohort_size AS retention
FROM m JOIN c USING (cliente_ID) JOIN s USING (cohort)
GROUP BY c.cohort, months_since, s.cohort_size
