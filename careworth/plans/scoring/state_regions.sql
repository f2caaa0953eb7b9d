-- The region of each known state code.
SELECT region, unnest(string_split(codes, ' ')) AS code
FROM (VALUES
    ('Northeast', 'CT ME MA NH RI VT NJ NY PA'),
    ('Midwest', 'IL IN MI OH WI IA KS MN MO NE ND SD'),
    ('South', 'DE FL GA MD NC SC VA DC WV AL KY MS TN AR LA OK TX'),
    ('West', 'AZ CO ID MT NV NM UT WY AK CA HI OR WA'),
    ('Territory', 'AS GU MP PR VI')
) AS regions (region, codes)
