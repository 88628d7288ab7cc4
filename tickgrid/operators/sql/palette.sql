-- The colour of each of the 256 bins.
WITH segments AS (
    SELECT range::INT AS bin, least(bin * 10 // 255, 9) AS stop, bin * 10 / 255 - stop AS share, [
        ('0x' || rgb)::INT
        FOR rgb IN string_split('006837 1a9850 66bd63 a6d96a d9ef8b ffffbf fee08b fdae61 f46d43 d73027 a50026', ' ')
    ] AS stops
    FROM range(256)
)
SELECT bin, '#' || array_to_string([
    printf('%02x', round(((stops[stop + 1] >> bits) & 255) * (1 - share)
        + ((stops[stop + 2] >> bits) & 255) * share)::INT)
    FOR bits IN [16, 8, 0]
], '') AS colour
FROM segments
