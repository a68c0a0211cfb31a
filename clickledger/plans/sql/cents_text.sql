-- The decimal x with two places and thousands separators.
if(x < 0, '-', '') || format('{:,}', trunc(abs(x))::HUGEINT) || right(x::DECIMAL(38,2)::VARCHAR, 3)
