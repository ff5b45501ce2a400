-- Display name per listed key, title case when missing.
SELECT state_key, coalesce(display_name, list_aggr(list_transform(string_split(lower(state_key), ' '),
       lambda w: upper(w[1]) || w[2:]), 'string_agg', ' ')) AS display
FROM beneficiaries
