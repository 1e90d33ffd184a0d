upper(regexp_replace(pair_name, @padding, '', 'g')) AS pair_name,
upper(regexp_replace(direction, @padding, '', 'g')) AS direction
