-- Each sea state with the wave height, in metres, that it stays strictly below.
SELECT label, below::DOUBLE AS below
FROM (VALUES
    ('Calm (glassy)', 0.1), ('Calm (rippled)', 0.5), ('Smooth', 1.25), ('Slight', 2.5), ('Moderate', 4), ('Rough', 6),
    ('Very rough', 9), ('High', 14), ('Very high', 'infinity'::DOUBLE)
) AS bands(label, below)
