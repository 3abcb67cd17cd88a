SELECT * FROM stage_flights WHERE cancelled IS TRUE OR diverted IS TRUE
