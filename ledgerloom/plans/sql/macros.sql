-- Expressions on one value that the statements share. Each is called on a plain column name.
CREATE MACRO trimmed(x) AS
    regexp_replace(x, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g');
CREATE MACRO is_blank(x) AS
    coalesce(trimmed(x), '') = '';
CREATE MACRO to_digit_key(x) AS
    nullif(ltrim(regexp_replace(x, '[^0-9]', '', 'g'), '0'), '');
CREATE MACRO to_padded(x) AS
    CASE WHEN regexp_full_match(trimmed(x), '[0-9]{1,8}') THEN lpad(trimmed(x), 8, '0')
    ELSE nullif(trimmed(x), '') END;
CREATE MACRO to_canonical(x) AS
    lpad(list_filter(
        regexp_split_to_array(upper(x), '[^\pL0-9_]+'),
        lambda word: regexp_full_match(word, '[A-Z]{2}[0-9]{6}|[0-9]{6,8}')
    )[1], 8, '0');
CREATE MACRO to_day(x) AS
    list_transform([trimmed(x)], lambda typed: CASE
        WHEN regexp_full_match(typed, '\d{4}-\d\d-\d\d') THEN try_strptime(typed, '%Y-%m-%d')
        WHEN regexp_full_match(typed, '\d\d? [A-Za-z]+ \d{4}') THEN try_strptime(typed, ['%d %B %Y', '%d %b %Y'])
        WHEN regexp_full_match(typed, '\d\d?/\d\d?/\d{4}') THEN try_strptime(typed, '%d/%m/%Y')
        WHEN regexp_full_match(typed, '\d\d?\.\d\d?\.\d{4}') THEN try_strptime(typed, '%d.%m.%Y')
        WHEN regexp_full_match(typed, '\d\d?\.\d\d?\.\d\d')
            THEN try_strptime(left(typed, -2) || '20' || right(typed, 2), '%d.%m.%Y')
    END)[1]::DATE;
CREATE MACRO to_utc_day(x) AS
    make_timestamp(epoch_us(x))::DATE;
CREATE MACRO to_half(x) AS
    'H' || (1 + month(x) // 7);
CREATE MACRO to_amount(x) AS
    CASE WHEN regexp_full_match(regexp_replace(x, '[^0-9.-]', '', 'g'), '-?(\d+\.?\d*|\.\d+)')
    THEN regexp_replace(x, '[^0-9.-]', '', 'g')::DOUBLE * if(trimmed(x) LIKE '(%)', -1, 1) + 0.0 END;
CREATE MACRO to_kind(x) AS
    if(regexp_full_match(
        regexp_replace(trimmed(x), '[, ]', '', 'g'),
        '(?i)[+-]?((\d(_?\d)*\.?|(\d(_?\d)*)?\.\d(_?\d)*)(e[+-]?\d(_?\d)*)?|nan|inf|infinity)'
    ), 'numeric', 'text');
CREATE MACRO to_sic_code(x) AS
    nullif(regexp_extract(trimmed(x), '^(\d{4,5})(\D|$)', 1), '');
CREATE MACRO to_plain_name(x) AS
    regexp_replace(
        array_to_string(regexp_extract_all(upper(x), '[\pL\p{Nd}]+'), ' '), '(^| )(LTD|LIMITED|PLC|LLP)$', ''
    );
