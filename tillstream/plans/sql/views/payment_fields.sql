card, year, month, day, time, merchant_name, merchant_city
