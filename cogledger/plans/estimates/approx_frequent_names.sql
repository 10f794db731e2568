SELECT data_type, data_name, count(*) AS facts, (SELECT count(*) FROM raw_data) AS total_facts
FROM raw_data
GROUP BY data_type, data_name
HAVING 200 * count(*) >= (SELECT count(*) FROM raw_data)
