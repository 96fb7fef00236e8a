SELECT customer_id,
       regexp_replace(coalesce(phone, ''), '^(\d{3})(\d{3})(\d{4})$',
           ['(\1) \2-\3', '\1-\2-\3', '\1.\2.\3', '\0', '+1\0', ''][(customer_id % 6 + 6) % 6 + 1]
       ) AS varied_phone,
       replace(regexp_replace(varied_phone, '[-() ]', '', 'g'), '+1', '') AS stripped_phone
FROM stored_customers
