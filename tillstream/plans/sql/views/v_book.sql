SELECT valid_from, max(rate) AS rate FROM usd_vnd_rates GROUP BY valid_from
