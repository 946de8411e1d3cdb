-- The columns of `features`, with the opponents and the points of call gathered into lists.
SELECT COLUMNS(lambda c: c NOT SIMILAR TO 'opp_.*|.*_(position|lengths)'),
       [recent_0_start_position, recent_0_point_of_call_1_position, recent_0_point_of_call_5_position,
        recent_0_point_of_call_final_position] AS recent_0_positions,
       list_value(*COLUMNS('^recent_0_.*_lengths$')) AS recent_0_lengths,
       list_value(*COLUMNS('^opp_._rank_in_odds$')) AS opp_rank_in_odds,
       list_value(*COLUMNS('^opp_._dollar_odds$')) AS opp_dollar_odds,
       list_value(*COLUMNS('^opp_._days_since_last_race$')) AS opp_days_since_last_race,
       list_value(*COLUMNS('^opp_._trainer_win_pct$')) AS opp_trainer_win_pct,
       list_value(*COLUMNS('^opp_._recent_0_course_surface$')) AS opp_recent_0_course_surface,
       list_value(*COLUMNS('^opp_._recent_0_distance_furlongs$')) AS opp_recent_0_distance_furlongs,
       list_value(*COLUMNS('^opp_._recent_0_dollar_odds$')) AS opp_recent_0_dollar_odds,
       list_value(*COLUMNS('^opp_._recent_0_trainer_win_pct$')) AS opp_recent_0_trainer_win_pct,
       list_value(*COLUMNS('^opp_._recent_0_race_speed_vs_par$')) AS opp_recent_0_race_speed_vs_par,
       list_value(*COLUMNS('^opp_._recent_0_horse_speed_vs_par$')) AS opp_recent_0_horse_speed_vs_par,
       list_value(*COLUMNS('^opp_._recent_0_speed_rating$')) AS opp_recent_0_speed_rating,
       list_value(*COLUMNS('^opp_._recent_0_speed_rating_vs_field_avg$')) AS opp_recent_0_speed_rating_vs_field_avg,
       list_value(*COLUMNS('^opp_._recent_0_speed_rating_vs_winner$')) AS opp_recent_0_speed_rating_vs_winner,
       list_value(*COLUMNS('^opp_._recent_0_start_position$')) AS opp_recent_0_start_position,
       list_value(*COLUMNS('^opp_._recent_0_official_final_position$')) AS opp_recent_0_official_final_position
FROM features
