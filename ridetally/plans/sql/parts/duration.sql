-- The seconds that the column tripduration stands for, or null.
(SELECT CASE
    WHEN regexp_full_match(bare, '[+-]?(NaN|Infinity)') THEN try_cast(ltrim(bare, '+') AS DOUBLE)
    WHEN regexp_full_match(bare, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?')
        THEN try_cast(rtrim(bare, 'dDfF') AS DOUBLE)
    WHEN hex.whole || hex.fraction <> ''
        THEN if(hex.sign = '-', -1, 1) * try_cast('0x' || hex.whole || hex.fraction AS UBIGINT)::DOUBLE
             * pow(2, try_cast(hex.power AS DOUBLE) - 4 * length(hex.fraction))
 END
 FROM (SELECT bare, regexp_extract(lower(bare), '^([+-]?)0x([0-9a-f]*)\.?([0-9a-f]*)p([+-]?[0-9]+)[df]?\z',
                                   ['sign', 'whole', 'fraction', 'power']) AS hex
       FROM (SELECT regexp_replace(replace(tripduration, ',', ''), '^[\x00-\x20]+|[\x00-\x20]+\z', '', 'g') AS bare)))
