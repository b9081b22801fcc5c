SELECT r.partition, r."offset", r.vendorId, r.payment_type, p.name AS payment_type_description, r.total_amount
FROM valid_rides r
LEFT JOIN (VALUES (1, 'Credit card'), (2, 'Cash'), (3, 'No charge'), (4, 'Dispute'), (5, 'Unknown'),
                  (6, 'Voided trip')) p(code, name) ON r.payment_type = p.code
