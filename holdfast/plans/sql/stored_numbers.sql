-- The feature table's numbers as doubles, with NaN as null.
SELECT user_id,
       if(isnan(COLUMNS(* EXCLUDE (user_id, gender))::DOUBLE),
          NULL, COLUMNS(* EXCLUDE (user_id, gender))::DOUBLE)
FROM feature_store
