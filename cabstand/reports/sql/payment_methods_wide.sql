SELECT month,
       nullif(count(*) FILTER (payment_method = 'Credit Card'), 0) AS credit_card,
       nullif(count(*) FILTER (payment_method = 'Cash'), 0) AS cash,
       nullif(count(*) FILTER (payment_method = 'No Charge'), 0) AS no_charge,
       nullif(count(*) FILTER (payment_method = 'Dispute'), 0) AS dispute,
       nullif(count(*) FILTER (payment_method = 'Other'), 0) AS other
FROM reported GROUP BY ALL
