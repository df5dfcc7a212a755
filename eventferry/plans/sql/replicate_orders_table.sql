SELECT * REPLACE (make_timestamptz(epoch_us(o_orderdate)) AS o_orderdate) FROM orders
