-- Supplier dimension.
SELECT supplier_id, company_name, city, region, country FROM src_suppliers
