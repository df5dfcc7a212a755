SELECT e.event_id::VARCHAR AS event_id,
    'Customer#' || lpad(user_id::VARCHAR, greatest(9, length(user_id::VARCHAR))::INTEGER, '0') AS name,
    CASE event_type WHEN 'click' THEN 'Click item' WHEN 'view' THEN 'Click item description'
        WHEN 'purchase' THEN 'Purchase item' ELSE 'Review item' END AS event_name,
    ['Food', 'Clothes', 'Eletronic', 'Game'][1 + (user_id % 4 + 4) % 4] AS category,
    sha1(e.event_id::VARCHAR) AS item_id,
    if(event_type = 'purchase', 1 + (e.event_id % 5 + 5) % 5, 0) AS item_quantity,
    make_timestamptz(epoch_us(ts)) AS event_time
FROM events e
WHERE event_type <> 'error'
