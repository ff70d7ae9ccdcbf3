-- Loading every dated day stores exactly the dated classified union rows.
SELECT * FROM classified_union WHERE date_of_transaction IS NOT NULL
