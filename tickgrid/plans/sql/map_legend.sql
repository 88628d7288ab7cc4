SELECT fuel, week_total, bin, colour, count(*) AS n_markers, lo, hi FROM ({{operators/colour_scale}}) GROUP BY ALL
