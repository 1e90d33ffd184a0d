('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null')
