-- The four standard categories, each with the spellings that the source systems use for it.
SELECT standard, unnest(spellings) AS spelling
FROM (VALUES
    ('Electronics', ['ELEC', 'electronics', 'Electronics']),
    ('Clothing', ['CLOTH', 'clothing', 'Clothing']),
    ('Furniture', ['FURN', 'furniture', 'Furniture']),
    ('Home Appliances', ['HOME', 'home appliances', 'Home Appliances', 'HOME APPLIANCES'])
) categories(standard, spellings)
