-- An expression: the column "text" with its plus signs and escapes decoded, or as it is if any of them is broken.
CASE WHEN regexp_full_match(text, '(?s)([^%]|%[0-9A-Fa-f]{2})*')
    THEN coalesce(try(decode(unhex(array_to_string(list_transform(
        regexp_extract_all(replace(text, '+', ' '), '(?s)%..|[^%]+'),
        lambda part: CASE WHEN part[1] = '%' THEN part[2:] ELSE hex(part) END), '')))), text)
    ELSE text END
