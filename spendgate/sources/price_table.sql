-- The price list with the dollar value of one billing unit.
SELECT endpoint_name, input_rate, output_rate, CAST(0.07 AS DECIMAL(3,2)) AS unit_price FROM endpoint_prices
