-- uses: network_demand
SELECT day_of_week, day_label,
  avg(CASE WHEN hour_of_day = 0 THEN demand_index END) AS "0",
  avg(CASE WHEN hour_of_day = 1 THEN demand_index END) AS "1",
  avg(CASE WHEN hour_of_day = 2 THEN demand_index END) AS "2",
  avg(CASE WHEN hour_of_day = 3 THEN demand_index END) AS "3",
  avg(CASE WHEN hour_of_day = 4 THEN demand_index END) AS "4",
  avg(CASE WHEN hour_of_day = 5 THEN demand_index END) AS "5",
  avg(CASE WHEN hour_of_day = 6 THEN demand_index END) AS "6",
  avg(CASE WHEN hour_of_day = 7 THEN demand_index END) AS "7",
  avg(CASE WHEN hour_of_day = 8 THEN demand_index END) AS "8",
  avg(CASE WHEN hour_of_day = 9 THEN demand_index END) AS "9",
  avg(CASE WHEN hour_of_day = 10 THEN demand_index END) AS "10",
  avg(CASE WHEN hour_of_day = 11 THEN demand_index END) AS "11",
  avg(CASE WHEN hour_of_day = 12 THEN demand_index END) AS "12",
  avg(CASE WHEN hour_of_day = 13 THEN demand_index END) AS "13",
  avg(CASE WHEN hour_of_day = 14 THEN demand_index END) AS "14",
  avg(CASE WHEN hour_of_day = 15 THEN demand_index END) AS "15",
  avg(CASE WHEN hour_of_day = 16 THEN demand_index END) AS "16",
  avg(CASE WHEN hour_of_day = 17 THEN demand_index END) AS "17",
  avg(CASE WHEN hour_of_day = 18 THEN demand_index END) AS "18",
  avg(CASE WHEN hour_of_day = 19 THEN demand_index END) AS "19",
  avg(CASE WHEN hour_of_day = 20 THEN demand_index END) AS "20",
  avg(CASE WHEN hour_of_day = 21 THEN demand_index END) AS "21",
  avg(CASE WHEN hour_of_day = 22 THEN demand_index END) AS "22",
  avg(CASE WHEN hour_of_day = 23 THEN demand_index END) AS "23"
FROM network_demand GROUP BY day_of_week, day_label
