-- The sold lines of known products.
SELECT * FROM wide_lines WHERE sold AND product_key IS NOT NULL
