SELECT * FROM stage_flights WHERE cancelled IS FALSE AND diverted IS FALSE
