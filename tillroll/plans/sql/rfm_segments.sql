-- uses: customer_rfm
-- RFM quintile scores from exact discrete cut points.
WITH cuts AS (
  SELECT quantile_disc(recency_days, [0.2, 0.4, 0.6, 0.8]) AS r,
         quantile_disc(frequency, [0.2, 0.4, 0.6, 0.8]) AS f,
         quantile_disc(monetary, [0.2, 0.4, 0.6, 0.8]) AS m
  FROM customer_rfm),
scored AS (
  SELECT c.customer_id, c.recency_days, c.frequency, c.monetary,
    CAST(5 - ((c.recency_days > r[1])::INT + (c.recency_days > r[2])::INT
              + (c.recency_days > r[3])::INT + (c.recency_days > r[4])::INT) AS INTEGER) AS r_score,
    CAST(1 + ((c.frequency > f[1])::INT + (c.frequency > f[2])::INT
              + (c.frequency > f[3])::INT + (c.frequency > f[4])::INT) AS INTEGER) AS f_score,
    CAST(1 + ((c.monetary > m[1])::INT + (c.monetary > m[2])::INT
              + (c.monetary > m[3])::INT + (c.monetary > m[4])::INT) AS INTEGER) AS m_score
  FROM customer_rfm c CROSS JOIN cuts)
SELECT *, CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_code
FROM scored
