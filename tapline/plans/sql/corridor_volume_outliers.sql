-- uses: trips
WITH sums AS (SELECT corridor_id, sum(pay_amount) AS total FROM trips GROUP BY corridor_id),
stats AS (SELECT avg(total) AS m, stddev_samp(total) AS s FROM sums)
SELECT corridor_id, total, (total - m) / s AS z_score FROM sums, stats
WHERE s > 1e-12 * greatest(1.0, abs(m)) AND abs((total - m) / s) > 3
