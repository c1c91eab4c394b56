-- uses: network_demand
SELECT * FROM network_demand
