SELECT store_id, CAST(to_json(s) AS VARCHAR) AS json
FROM (SELECT store_id, {'store_id': store_id, 'store_code': store_code, 'store_name': store_name,
                        'region': region, 'city': city, 'opened_on': opened_on, 'closed_on': closed_on,
                        'manager_email': manager_email} AS s
      FROM stores)
