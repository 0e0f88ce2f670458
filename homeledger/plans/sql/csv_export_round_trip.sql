SELECT listing_key, extract_month, listing_contract_date, list_price, lot_size_acres, latitude,
    view_yn,
    if(COLUMNS('^(postal_code|list_office_name|unparsed_address|public_remarks)$') IN (
        '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
        '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
    ), NULL, COLUMNS('^(postal_code|list_office_name|unparsed_address|public_remarks)$'))
FROM typed_rows
WHERE dataset = 'listing'
