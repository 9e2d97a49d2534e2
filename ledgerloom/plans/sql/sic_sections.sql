WITH elements AS (
    SELECT company_key, generate_subscripts(sic_codes, 1)::INT AS code_position, unnest(sic_codes) AS element
    FROM unique_register
), sections(sic_section, low, high) AS (VALUES
    ('A', 1, 3), ('B', 5, 9), ('C', 10, 33), ('D', 35, 35), ('E', 36, 39), ('F', 41, 43), ('G', 45, 47),
    ('H', 49, 53), ('I', 55, 56), ('J', 58, 63), ('K', 64, 66), ('L', 68, 68), ('M', 69, 75), ('N', 77, 82),
    ('O', 84, 84), ('P', 85, 85), ('Q', 86, 88), ('R', 90, 93), ('S', 94, 96), ('T', 97, 98), ('U', 99, 99)
)
SELECT company_key, code_position, sic_code, sic_section,
    sic_section IS NOT NULL AND count(sic_section) OVER (PARTITION BY company_key ORDER BY code_position) = 1
        AS is_main
FROM (SELECT *, to_sic_code(element) AS sic_code FROM elements)
LEFT JOIN sections ON left(sic_code, 2)::INT BETWEEN low AND high
