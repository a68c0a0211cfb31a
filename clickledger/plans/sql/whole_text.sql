-- The decimal x rounded half to even to a whole number, with thousands separators and its sign.
if(x < 0, '-', '') || format('{:,}', (
    trunc(abs(x))::HUGEINT
    + (abs(x) % 1 > 0.5 OR (abs(x) % 1 = 0.5 AND trunc(abs(x))::HUGEINT % 2 = 1))::INT))
