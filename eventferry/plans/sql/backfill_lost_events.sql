SELECT * FROM source_as_warehouse WHERE row_seq IN (SELECT row_seq FROM source_delivery WHERE delivery = 'lost')
