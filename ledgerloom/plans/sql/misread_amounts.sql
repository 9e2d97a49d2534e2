SELECT doc_id, field_name, fact_ord, amount AS displayed_amount,
    amount * pow(10, if(regexp_full_match(scale_attr, '-?\d\d?'), scale_attr, '0')::INT)
        * if(sign_attr = '-', -1, 1) AS corrected_amount
FROM resolve_fields JOIN _facts USING (doc_id, fact_ord)
WHERE displayed_amount <> corrected_amount
