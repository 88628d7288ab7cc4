REPLACE (if(isnan(e5), NULL, e5) AS e5, if(isnan(e10), NULL, e10) AS e10, if(isnan(diesel), NULL, diesel) AS diesel)
