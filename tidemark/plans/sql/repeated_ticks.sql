-- Tick ids delivered more than once.
SELECT tick_id, count(*)::BIGINT AS copies FROM price_ticks GROUP BY tick_id HAVING count(*) > 1
