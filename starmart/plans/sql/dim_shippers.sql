-- Shipper dimension.
SELECT shipper_id, company_name FROM src_shippers
