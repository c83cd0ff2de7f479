WITH pairs AS (
    SELECT hex(body) AS original, printf('%02X', xor(('0x' || original[:2])::INT, 1)) || original[3:] AS flipped
    FROM site_files WHERE body <> ''
)
SELECT bit_count(xor(unhex(sha256(unhex(original)))::BIT, unhex(sha256(unhex(flipped)))::BIT))::INT AS distance,
       count(*) AS pair_count, count(*) / (SELECT count(*) FROM pairs) AS pair_share
FROM pairs
GROUP BY distance
