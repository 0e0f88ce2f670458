SELECT dataset,
    count(*) FILTER (close_date < listing_contract_date) AS close_before_listing,
    count(*) FILTER (close_date < purchase_contract_date) AS close_before_purchase,
    count(*) FILTER (purchase_contract_date < listing_contract_date) AS purchase_before_listing
FROM datasets LEFT JOIN homes USING (dataset)
GROUP BY dataset
