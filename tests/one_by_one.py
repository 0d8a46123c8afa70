"""Sequential reference implementation of the forum's business rules, used to verify the distributed load."""

import unicodedata


def normalize_name(name):
    return "".join(
        char
        for char in unicodedata.normalize("NFD", name.lower())
        if not unicodedata.combining(char)
    )


def is_well_formed(name, action, text, valid_actions):
    if action not in valid_actions or len(name or "") > 255:
        return False
    if action == "create_topic":
        return text is not None and len(text) <= 255
    return action != "write_message" or (
        text is not None and len(text.encode()) <= 65_535
    )


def load_sequentially(requests, valid_actions):
    """Apply the requests in order to an empty forum and return the resulting log rows, users, topics and messages."""
    log, users, topics, messages = [], {}, {}, []
    seen_ips = set()
    online_users = set()
    last_topic_id = 0
    for seq, time, ip, name, action, target, text in sorted(set(requests)):
        if not is_well_formed(name, action, text, valid_actions):
            continue
        if ip not in seen_ips:
            seen_ips.add(ip)
            name, action = None, "first_visit"
        user_id = (
            users[normalize_name(name)][0]
            if name is not None and normalize_name(name) in users
            else None
        )
        is_allowed = {
            "registration": name is not None and user_id is None,
            "login": user_id is not None and user_id not in online_users,
            "logout": user_id in online_users,
            "create_topic": user_id in online_users,
            "delete_topic": user_id in online_users
            and target in topics
            and topics[target][1] == user_id,
            "write_message": target in topics,
            "view_topic": bool(topics),
        }.get(action, True)
        entity = (None, None)
        match action if is_allowed else None:
            case "registration":
                user_id = len(users) + 1
                users[normalize_name(name)] = (user_id, name)
                online_users.add(user_id)
            case "login" | "logout":
                online_users ^= {user_id}
            case "create_topic":
                last_topic_id += 1
                topics[seq] = (last_topic_id, user_id, text, time)
                entity = ("topic", last_topic_id)
            case "delete_topic":
                entity = ("topic", topics.pop(target)[0])
            case "write_message":
                messages.append(
                    (len(messages) + 1, user_id, topics[target][0], text, time)
                )
                entity = ("message", len(messages))
        log.append(
            (
                seq,
                len(log) + 1,
                user_id,
                action,
                "success" if is_allowed else "error",
                *entity,
                time,
            )
        )
    active_topic_ids = {topic[0] for topic in topics.values()}
    return (
        log,
        list(users.values()),
        list(topics.values()),
        [message for message in messages if message[2] in active_topic_ids],
    )
