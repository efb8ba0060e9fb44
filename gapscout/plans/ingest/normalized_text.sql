-- An expression: the column "text" without outer Unicode white space, in lower case.
lower(regexp_replace(text, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g'))
