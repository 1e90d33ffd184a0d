count(*) AS bars, max(bar_time) AS current_bar_time,
last(close_price ORDER BY bar_time, received_at, close_price) AS current_price,
max(high_price) AS highest_price, min(low_price) AS lowest_price, avg(close_price) AS average_price
