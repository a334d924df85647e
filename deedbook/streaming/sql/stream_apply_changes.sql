SELECT * FROM ${apply_sale_changes}
