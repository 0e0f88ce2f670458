SELECT listing_key, close_price, contract_day,
    if(contract_day - observed <= 14, observed, NULL) AS rate_day,
    if(rate_day IS NULL, NULL, rate) AS weekly_rate,
    if(close_price > 0 AND weekly_rate > 0,
       close_price * (weekly_rate / 1200) / (1 - pow(1 + weekly_rate / 1200, -360)),
       NULL) AS monthly_payment
FROM (SELECT *, purchase_contract_date::DATE AS contract_day FROM sales)
ASOF LEFT JOIN (SELECT rate_date::DATE AS observed, avg(rate) AS rate FROM valid_rates GROUP BY 1)
    ON contract_day >= observed
