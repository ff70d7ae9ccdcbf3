-- One access email per franchisee text: the smallest non-null email.
SELECT franchisee, min(email) AS email FROM franchise_access GROUP BY franchisee
